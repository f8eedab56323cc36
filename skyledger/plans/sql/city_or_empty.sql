SELECT place_id, coalesce(address['city'], '') AS city FROM gazetteer
