SELECT codigo_tallo_cie11, count(*) AS records, coalesce(sum(total), 0)::BIGINT AS visits,
       count(DISTINCT glosa_causa) AS n_spellings, count(DISTINCT glosa_norm) AS n_keys
FROM curated GROUP BY ALL
