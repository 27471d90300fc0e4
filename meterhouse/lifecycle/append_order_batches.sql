-- Each batch's verdict, and the table as it stood afterwards.
WITH batches AS (
    SELECT batch_no, count(*) AS batch_rows, count(*) - count(id) AS null_ids, sum(amount) AS amount
    FROM order_batches GROUP BY ALL
)
SELECT batch_no, batch_rows, null_ids, null_ids = 0 AS accepted,
       if(null_ids = 0, count(*) FILTER (null_ids = 0) OVER so_far, NULL) AS version_no,
       (sum(if(null_ids = 0, batch_rows, 0)) OVER so_far)::BIGINT AS table_rows,
       sum(amount) FILTER (null_ids = 0) OVER so_far AS table_amount
FROM batches WINDOW so_far AS (ORDER BY batch_no)
