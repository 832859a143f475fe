-- uses: headline_kpis
SELECT * FROM headline_kpis
