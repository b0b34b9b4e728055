WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq) AS turn
    FROM (SELECT DISTINCT seq, uid, op, field_name, operand FROM item_changes
        WHERE op IN ('add', 'subtract', 'multiply', 'divide'))
), states AS (
    SELECT uid, price, quantity, total, 0::BIGINT AS applied, 0::BIGINT AS turn FROM item_nodes
    WHERE uid IN (SELECT uid FROM steps)
    UNION ALL
    SELECT uid, CASE WHEN ok AND field_name = 'price' THEN result ELSE price END,
           CASE WHEN ok AND field_name = 'quantity' THEN result ELSE quantity END,
           CASE WHEN ok AND field_name = 'total' THEN result ELSE total END, applied + ok::INTEGER, turn + 1
    FROM (
        SELECT s.*, field_name,
               CASE field_name WHEN 'price' THEN price WHEN 'quantity' THEN quantity
                   WHEN 'total' THEN total END AS value,
               CASE op WHEN 'add' THEN value + operand WHEN 'subtract' THEN value - operand
                       WHEN 'multiply' THEN value * operand ELSE value / nullif(operand, 0) END AS result,
               coalesce(isfinite(operand) AND isfinite(result), false) AS ok
        FROM states s JOIN steps r ON r.uid = s.uid AND r.turn = s.turn + 1
    )
)
SELECT uid, price, quantity, total, applied, turn - applied AS refused
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY uid)
