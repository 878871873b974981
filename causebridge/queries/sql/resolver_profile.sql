SELECT count(*) AS n_keys,
       count(*) FILTER (precision_semantica = 'Exacta') AS n_exactos,
       count(*) FILTER (precision_semantica = 'Agregada') AS n_agregados,
       count(*) FILTER (precision_semantica = 'Proxy') AS n_proxy,
       count(*) FILTER (riesgo_quiebre_serie = 'Alto') AS n_riesgo
FROM resolver
