-- uses: candidates
SELECT DISTINCT ship_mode FROM candidates
