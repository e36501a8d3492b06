WITH RECURSIVE holdings AS (
    SELECT DISTINCT sp_id, CASE WHEN length(vin) = 17 THEN vin END AS vin
    FROM listings
    WHERE sp_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.sp_id AS one, b.sp_id AS other FROM holdings a JOIN holdings b USING (vin)
), reach(sp_id, member) AS (
    SELECT sp_id, sp_id FROM holdings
    UNION
    SELECT sp_id, other FROM reach JOIN links ON one = member
), dealers AS (
    SELECT sp_id, min(member) AS network_id FROM reach GROUP BY sp_id
), networks AS (
    SELECT network_id, count(DISTINCT sp_id) AS network_dealers,
        count(DISTINCT vin) AS network_vehicles
    FROM dealers JOIN holdings USING (sp_id)
    GROUP BY network_id
)
SELECT * FROM dealers JOIN networks USING (network_id)
