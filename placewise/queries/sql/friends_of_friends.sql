SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, candidate_id) AS INTEGER) AS rank,
       candidate_id, common_friends
FROM (
    SELECT a.user_id, b.user_id AS candidate_id, count(*) AS common_friends
    FROM friendships a JOIN friendships b ON a.contact_id = b.contact_id AND a.user_id <> b.user_id
    GROUP BY ALL
) p
WHERE NOT EXISTS (SELECT 1 FROM symmetric_contacts c WHERE c.user_id = p.user_id AND c.contact_id = p.candidate_id)
QUALIFY rank <= 10
