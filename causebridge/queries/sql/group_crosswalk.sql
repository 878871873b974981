SELECT grupo_epidemiologico, grupo_gestion_red, count(DISTINCT codigo_tallo_cie11) AS n_codes,
       coalesce(sum(total), 0)::BIGINT AS visits,
       visits / nullif(sum(visits) OVER (PARTITION BY grupo_epidemiologico), 0)
           AS share_of_epidemiological,
       visits / nullif(sum(visits) OVER (PARTITION BY grupo_gestion_red), 0) AS share_of_management
FROM clinical GROUP BY 1, 2
