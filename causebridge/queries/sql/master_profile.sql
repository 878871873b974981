SELECT count(*) AS n_codes, count(DISTINCT [capitulo]) AS n_caps,
       count(*) FILTER (es_hoja) AS n_hojas, count(*) FILTER (es_residual) AS n_residual
FROM masters WHERE edition = 'current'
