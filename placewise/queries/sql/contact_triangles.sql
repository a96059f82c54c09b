SELECT user_id, contacts, coalesce(closed, 0) AS triangles,
       CASE WHEN contacts > 1 THEN triangles / (contacts * (contacts - 1) / 2) ELSE 0 END AS clustering
FROM (SELECT user_id, count(*) AS contacts FROM symmetric_contacts GROUP BY user_id)
LEFT JOIN (
    SELECT a.user_id, count(*) AS closed
    FROM symmetric_contacts a
    JOIN symmetric_contacts b ON a.user_id = b.user_id AND a.contact_id < b.contact_id
    JOIN symmetric_contacts c ON c.user_id = a.contact_id AND c.contact_id = b.contact_id
    GROUP BY a.user_id
) USING (user_id)
