SELECT codigo_tallo_cie11, age_band, coalesce(sum(n), 0)::BIGINT AS visits,
       count(*) - count(n) AS records_missing,
       visits / nullif(sum(visits) OVER (PARTITION BY codigo_tallo_cie11), 0) AS share
FROM clinical
UNPIVOT INCLUDE NULLS (n FOR age_band IN (edad_0, edad_1_4, edad_5_14, edad_15_64, edad_65_mas))
GROUP BY 1, 2
