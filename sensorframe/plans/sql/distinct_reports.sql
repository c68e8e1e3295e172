-- Each report once, with null for non-finite metrics.
SELECT DISTINCT ON (report_id) * REPLACE (
    CASE WHEN isfinite(train_accuracy) THEN train_accuracy END AS train_accuracy,
    CASE WHEN isfinite(eval_accuracy) THEN eval_accuracy END AS eval_accuracy,
    CASE WHEN isfinite(test_accuracy) THEN test_accuracy END AS test_accuracy,
    CASE WHEN isfinite(train_loss) THEN train_loss END AS train_loss,
    CASE WHEN isfinite(eval_loss) THEN eval_loss END AS eval_loss,
    CASE WHEN isfinite(test_loss) THEN test_loss END AS test_loss,
    CASE WHEN isfinite(train_score) THEN train_score END AS train_score,
    CASE WHEN isfinite(eval_score) THEN eval_score END AS eval_score,
    CASE WHEN isfinite(test_score) THEN test_score END AS test_score)
FROM trial_reports
