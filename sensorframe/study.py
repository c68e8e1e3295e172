"""Table schemas and code mappings for the two driving studies.

Each table is stored in the data directory as `<name>.parquet`, which may be a file or a directory.
"""

# Main study. Sample and record ids increase in logging order.
SENSOR_SAMPLES = """
    sample_id BIGINT, session_id BIGINT, subject_id BIGINT, time_s DOUBLE, ecg DOUBLE, gsr DOUBLE,
    slider_value DOUBLE, error_count INT, scenario_no BIGINT, mode_no BIGINT"""
FEATURE_SAMPLES = """
    sample_id BIGINT, session_id BIGINT, subject_id BIGINT, scenario_no BIGINT, mode_no BIGINT,
    time_s DOUBLE, slider_value DOUBLE, ecg_raw DOUBLE, ecg_clean DOUBLE, ecg_rate DOUBLE,
    eda_clean DOUBLE, eda_tonic DOUBLE, eda_phasic DOUBLE"""
LANDING_FILES = "file_id BIGINT, path STRING, uploaded_at TIMESTAMP_NTZ, content STRING"
LIVE_RECORDS = (
    "record_id BIGINT, received_at TIMESTAMP_NTZ, session_id BIGINT, payload STRING"
)

# Manually maintained study configuration. These two tables do not grow with the recordings.
SCENARIOS = "scenario_no BIGINT, family STRING, path_template STRING, slack_s DOUBLE, event_times ARRAY<DOUBLE>"
EVENT_SCHEDULE = (
    "entry_no BIGINT, family STRING, event STRING, lo_s DOUBLE, hi_s DOUBLE"
)

# Saved reservoir models and the log of tuning runs.
MODEL_CHECKPOINTS = """
    model_id BIGINT, subject_id BIGINT, task STRING, leakage DOUBLE,
    units ARRAY<STRUCT<w_tonic: DOUBLE, w_phasic: DOUBLE, bias: DOUBLE, readout: DOUBLE>>,
    links ARRAY<STRUCT<src: INT, dst: INT, weight: DOUBLE>>"""
TRIAL_REPORTS = """
    report_id BIGINT, trial_id BIGINT, subject_id BIGINT, task STRING, phase STRING, iteration INT,
    reported_at TIMESTAMP_NTZ,
    config STRUCT<hidden_size: INT, rho: DOUBLE, leakage: DOUBLE, input_scaling: DOUBLE, initializer: STRING>,
    train_accuracy DOUBLE, eval_accuracy DOUBLE, test_accuracy DOUBLE,
    train_loss DOUBLE, eval_loss DOUBLE, test_loss DOUBLE,
    train_score DOUBLE, eval_score DOUBLE, test_score DOUBLE"""

# First study: wearable readings, the scenario run log, the traces merged from both, and the questionnaires.
WEARABLE_SIGNALS = "reading_id BIGINT, prob_id STRING, ts_corr STRING, ecg_data DOUBLE, gsr_data DOUBLE"
SCENARIO_RUNS = """
    run_id BIGINT, prob_id STRING, scenario_no BIGINT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ,
    duration STRING"""
MERGED_TRACES = """
    trace_id BIGINT, prob_id BIGINT, scenario_no BIGINT, offset_s DOUBLE, ecg_data DOUBLE, gsr_data DOUBLE,
    ecg_data_diff DOUBLE, gsr_data_diff DOUBLE, event STRING"""
QUESTIONNAIRES = """
    response_id BIGINT, prob_id BIGINT,
    s1m1q8 INT, s2m1q8 INT, s3m1q8 INT, s4m1q8 INT, s5m1q8 INT, s6m1q8 INT, remark STRING"""

# The default sampling rate, and the sampling rates of all rigs in use.
RATE_HZ = 100
RIG_RATES_HZ = (50, 100, 250)
SLIDER_RANGE = 1024

# Scenario codes of the main study: a resting drive, eleven collection drives and an adaptive validation drive.
BASELINE_SCENARIO = 0
COLLECTION_SCENARIOS = list(range(1, 12))
VALIDATION_SCENARIO = 12

# Name-to-code mappings for driving modes, routes, and the train/eval/test splits of both studies.
MODES = {"Eco": [1], "Comfort": [2], "Sport": [3]}
ROUTES = {"1": [3, 4, 5], "2": [6, 7, 8], "3": [9, 10, 11]}
MAIN_STUDY_SPLITS = {"train": [3, 5, 6, 7, 10, 11], "eval": [4, 8, 9], "test": [1, 2]}
FIRST_STUDY_SPLITS = {"train": [1, 2, 3, 4], "eval": [5], "test": [6]}
FIRST_STUDY_SCENARIOS = [1, 2, 3, 4, 5, 6]
SPLITS = ["train", "eval", "test"]

# Key columns. A session is one recording; a drive is the part of a session with one subject and one scenario.
SESSION = ["session_id"]
DRIVE = ["subject_id", "session_id", "scenario_no"]

# Predictions and targets above the threshold are classified as stressed. Every ridge fit searches these penalties.
DECISION_THRESHOLD = 0.5
PENALTIES = [0.00001, 0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
