SELECT year(fecha)::INT AS year, coalesce(sum(total), 0)::BIGINT AS visits_all,
       coalesce(sum(total) FILTER (codigo_tallo_cie11 IS NULL), 0)::BIGINT AS visits_unmapped,
       coalesce(sum(total) FILTER (codigo_tallo_cie11 = 'OP00'), 0)::BIGINT
           AS visits_administrative,
       coalesce(sum(total) FILTER (codigo_tallo_cie11 <> 'OP00' AND es_total), 0)::BIGINT
           AS visits_subtotal,
       visits_all - visits_unmapped - visits_administrative - visits_subtotal AS visits_clinical,
       visits_all / nullif(visits_clinical, 0) AS inflation
FROM curated GROUP BY 1
