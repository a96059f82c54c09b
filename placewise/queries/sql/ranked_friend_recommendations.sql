WITH pairs AS (
    SELECT p.*, CAST(round(1000 * distance_km) AS BIGINT) AS distance_m, (
               SELECT count(*) FROM symmetric_contacts a JOIN symmetric_contacts b ON a.contact_id = b.contact_id
               WHERE a.user_id = p.user_left AND b.user_id = p.user_right
           ) AS common_contacts
    FROM close_pairs p
    WHERE zone_id = right_zone_id AND shared_channels > 0 AND NOT in_contact
)
SELECT user_id, CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY common_contacts DESC, shared_channels DESC, distance_m, candidate_id
       ) AS INTEGER) AS rank, candidate_id, common_contacts, shared_channels, distance_m
FROM (SELECT *, unnest([user_left, user_right]) AS user_id, unnest([user_right, user_left]) AS candidate_id FROM pairs)
QUALIFY rank <= 10
