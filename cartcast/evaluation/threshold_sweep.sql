-- Precision, recall and F1 at every hundredth.
-- uses: labelled_scores
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1,
       tp > 0 AND rank() OVER (ORDER BY tp / greatest(2 * tp + fp + fn, 1) DESC, threshold) = 1
           AS is_best
FROM (
    SELECT k / 100 AS threshold, count(*) FILTER (score > k / 100 AND bought) AS tp,
           count(*) FILTER (score > k / 100 AND NOT bought) AS fp,
           count(*) FILTER (score <= k / 100 AND bought) AS fn
    FROM (SELECT *, unnest(range(1, 100)) AS k FROM labelled_scores) GROUP BY k
)
