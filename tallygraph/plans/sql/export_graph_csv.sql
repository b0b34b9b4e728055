-- uses: graph_rows
SELECT * FROM graph_rows
