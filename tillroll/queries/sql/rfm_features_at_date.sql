-- uses: scored_populations
SELECT * EXCLUDE (variant, part) REPLACE (monetary::DOUBLE AS monetary)
FROM scored_populations
WHERE variant = 'december'
