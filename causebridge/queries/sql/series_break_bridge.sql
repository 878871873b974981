WITH placed AS (
    SELECT year(fecha)::INT AS year, coalesce(total, 0) AS total,
           coalesce(old_chapter, capitulo) AS old, coalesce(capitulo, old_chapter) AS new
    FROM clinical LEFT JOIN old_chapters USING (grupo_gestion_red)
    LEFT JOIN master ON codigo_tallo = codigo_tallo_cie11
    WHERE fecha IS NOT NULL
)
SELECT year, capitulo,
       sum(if(old = capitulo, total, 0))::BIGINT AS visits_old,
       sum(if(new = capitulo, total, 0))::BIGINT AS visits_new,
       sum(if(new <> capitulo, total, 0))::BIGINT AS moved_out,
       sum(if(old <> capitulo, total, 0))::BIGINT AS moved_in,
       (visits_new - visits_old) / nullif(visits_old, 0) AS apparent_change
FROM (SELECT *, unnest(list_distinct([old, new])) AS capitulo FROM placed WHERE old IS NOT NULL)
GROUP BY 1, 2
