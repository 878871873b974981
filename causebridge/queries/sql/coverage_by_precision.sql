SELECT precision_semantica, count(*) AS records, count(*) / sum(count(*)) OVER () AS share
FROM curated GROUP BY precision_semantica
