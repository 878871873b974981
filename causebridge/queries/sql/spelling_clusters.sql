-- Two keys are linked if they are equal once a character is taken from one, or from the same
-- place in both.
WITH RECURSIVE keys AS MATERIALIZED (
    SELECT glosa_norm, count(glosa_causa) AS records, min(r.codigo_tallo_cie11) AS code,
           row_number() OVER (ORDER BY glosa_norm) AS id
    FROM curated FULL JOIN resolver r USING (glosa_norm) WHERE glosa_norm <> '' GROUP BY 1
), shortened AS MATERIALIZED (
    SELECT id, place, md5(left(glosa_norm, place) || substr(glosa_norm, place + 2)) AS rest
    FROM (SELECT *, unnest(range(length(glosa_norm))) AS place FROM keys)
), links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM shortened x JOIN shortened y USING (place, rest)
    UNION SELECT x.id, keys.id FROM shortened x JOIN keys ON md5(glosa_norm) = rest
    UNION SELECT keys.id, x.id FROM shortened x JOIN keys ON md5(glosa_norm) = rest
), reachable AS (
    SELECT id, id AS relative FROM keys
    UNION SELECT id, b FROM reachable JOIN links ON a = relative
)
SELECT own.glosa_norm, min(kin.glosa_norm) AS family, count(*) AS family_size, own.records,
       if(count(DISTINCT kin.code) = 1, min(kin.code), NULL) AS family_code
FROM keys own JOIN reachable USING (id) JOIN keys kin ON kin.id = relative GROUP BY ALL
