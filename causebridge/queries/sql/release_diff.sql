SELECT * FROM (
    SELECT codigo_tallo,
           CASE WHEN o.edition IS NULL THEN 'added' WHEN n.edition IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           CASE WHEN change = 'changed' THEN concat_ws(',',
               if(o.descripcion IS DISTINCT FROM n.descripcion, 'descripcion', NULL),
               if(o.capitulo IS DISTINCT FROM n.capitulo, 'capitulo', NULL),
               if(o.es_hoja IS DISTINCT FROM n.es_hoja, 'es_hoja', NULL),
               if(o.es_residual IS DISTINCT FROM n.es_residual, 'es_residual', NULL)
           ) END AS changed_fields,
           o.descripcion AS old_descripcion, n.descripcion AS new_descripcion,
           o.capitulo AS old_capitulo, n.capitulo AS new_capitulo
    FROM master o FULL JOIN draft_master n USING (codigo_tallo)
) WHERE changed_fields IS DISTINCT FROM ''
