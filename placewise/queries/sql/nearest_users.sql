SELECT user_id, CAST(generate_subscripts(nearest, 1) AS INTEGER) AS rank, unnest(nearest).id AS neighbour_id,
       unnest(nearest).metres AS distance_m
FROM (
    SELECT user_left AS user_id, min({metres: CAST(round(1000 * distance_km) AS BIGINT), id: user_right}, 5) AS nearest
    FROM user_distances
    GROUP BY user_left
)
