SELECT d.orden, d.glosa_original, glosa_norm,
       if(r.orden IS NULL, 'empty_key', 'duplicate') AS reason, r.orden AS kept_orden,
       d.codigo_tallo_cie11 <> r.codigo_tallo_cie11
           OR d.grupo_epidemiologico <> r.grupo_epidemiologico
           OR d.grupo_gestion_red <> r.grupo_gestion_red
           OR d.es_total <> r.es_total OR d.es_residual <> r.es_residual AS conflicts
FROM label_dictionary d
LEFT JOIN label_key ON raw = d.glosa_original
LEFT JOIN resolver r USING (glosa_norm)
WHERE d.orden IS DISTINCT FROM r.orden
