SELECT count(*) AS total, count(codigo_tallo_cie11) AS mapped,
       count(*) - count(codigo_tallo_cie11) AS unmapped,
       count(codigo_tallo_cie11) / nullif(count(*), 0) AS coverage
FROM curated
