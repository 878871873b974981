SELECT make_timestamp(epoch_us(recibido_en))::DATE AS arrival_date, count(*) AS records,
       count(*) FILTER (precision_semantica = 'Exacta') AS n_exacta,
       count(*) FILTER (precision_semantica = 'Agregada') AS n_agregada,
       count(*) FILTER (precision_semantica = 'Proxy') AS n_proxy,
       count(*) FILTER (precision_semantica IS NULL) AS unmapped,
       count(precision_semantica) / count(*) AS coverage
FROM curated GROUP BY ALL
