SELECT row_id, city_name, country_id, place_key FROM ${keyed_competitions}
