WITH binned AS (
    SELECT manga_id, rating_average,
        [greatest(0, TRY_CAST(
            regexp_extract(rating_distribution ->> ('$."' || score || '"'), {{whole_number}}) AS INTEGER
        )) FOR score IN range(1, 11)] AS histogram
    FROM {{stage_statistics}}
), counted AS (
    SELECT *, list_sum(histogram)::BIGINT AS votes FROM binned
)
SELECT manga_id, histogram, votes,
    list_sum([score * histogram[score] FOR score IN range(1, 11)]) / nullif(votes, 0) AS mean_score,
    [score FOR score IN range(1, 11) IF votes > 0 AND 2 * list_sum(histogram[1:score]) >= votes][1]
        ::INTEGER AS median_score,
    rating_average
FROM counted
