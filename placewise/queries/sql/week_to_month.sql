SELECT DISTINCT week, month FROM zone_mart
