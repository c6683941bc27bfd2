SELECT competition_id,
       CAST(row_number() OVER (PARTITION BY competition_id ORDER BY similarity DESC, other_id)
            AS INTEGER) AS overlap_rank,
       other_id, n_shared, similarity
FROM ${shared_competitors}
QUALIFY overlap_rank <= 5
