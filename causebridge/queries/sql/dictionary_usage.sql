SELECT glosa_norm, orden, r.codigo_tallo_cie11, count(glosa_causa) AS records,
       coalesce(sum(total), 0)::BIGINT AS visits, count(DISTINCT glosa_causa) AS n_spellings,
       max(recibido_en) AS last_received
FROM resolver r LEFT JOIN curated USING (glosa_norm) GROUP BY ALL
