-- The customer table, with exact spend.
-- uses: scored_populations
SELECT * EXCLUDE (variant, part) FROM scored_populations WHERE variant = 'usual'
