SELECT glosa_causa, glosa_norm, count(*) AS records FROM curated GROUP BY ALL
