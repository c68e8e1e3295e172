SELECT reading_id, run_id, prob_id, scenario,
    (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY prob_id, scenario)) / 1e6 AS offset_s
FROM ${assign_scenarios}
