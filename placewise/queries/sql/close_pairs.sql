SELECT d.*, coalesce(len(list_intersect(a.channels, b.channels)), 0) AS shared_channels,
       c.user_id IS NOT NULL AS in_contact
FROM (SELECT * FROM user_distances WHERE user_left < user_right AND distance_km <= 1) d
LEFT JOIN user_channel_sets a ON a.user_id = d.user_left
LEFT JOIN user_channel_sets b ON b.user_id = d.user_right
LEFT JOIN symmetric_contacts c ON c.user_id = d.user_left AND c.contact_id = d.user_right
