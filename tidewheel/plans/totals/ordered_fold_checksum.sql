SELECT feed_id, count(*) AS n,
       printf('%08x', list_reduce(
           list(v::BIGINT ORDER BY seq),
           lambda acc, x: ((31 * acc + x) % 1000000007 + 1000000007) % 1000000007,
           10::BIGINT
       )) AS digest
FROM readings
WHERE v IS NOT NULL
GROUP BY feed_id
