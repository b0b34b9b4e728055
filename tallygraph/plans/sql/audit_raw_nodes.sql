-- uses: node_faults
SELECT node_id, property, rule FROM node_faults
