SELECT uid, split, rank FROM (
    SELECT uid, split, row_number() OVER (PARTITION BY split ORDER BY uid) AS rank FROM reg
) WHERE rank <= 5
