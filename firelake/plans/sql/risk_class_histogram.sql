SELECT risco_classe, count(*) AS linhas FROM curated WHERE risco_classe IS NOT NULL
GROUP BY risco_classe ORDER BY linhas DESC, risco_classe
