-- uses: contacts
-- The fewest customers to pass between two shared contacts, for every pair that is connected.
WITH RECURSIVE shared AS (
    SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) > 1
), links AS (
    SELECT DISTINCT a.contact AS here, b.contact AS there FROM shared a JOIN shared b USING (customer_id)
), reach (origin, target) AS (
    SELECT here, there FROM links
    UNION
    SELECT origin, there FROM reach JOIN links ON here = target
), walks (origin, target, steps, longest) AS (
    SELECT origin, origin, 0, count(*) FROM reach GROUP BY origin
    UNION
    SELECT origin, there, steps + 1, longest FROM walks JOIN links ON here = target AND here <> there
    WHERE steps < longest
)
SELECT origin, target, min(steps) AS steps FROM walks GROUP BY ALL
