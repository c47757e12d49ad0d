-- A point of the curve at every distinct score.
-- uses: labelled_scores
SELECT DISTINCT score AS threshold, count(*) FILTER (bought) OVER higher AS tp,
       count(*) FILTER (NOT bought) OVER higher AS fp, tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(count(*) FILTER (bought) OVER (), 0) AS recall,
       fp / nullif(count(*) FILTER (NOT bought) OVER (), 0) AS false_positive_rate
FROM labelled_scores
WINDOW higher AS (ORDER BY score DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
