-- uses: jdbc_append
SELECT DISTINCT * FROM jdbc_append
