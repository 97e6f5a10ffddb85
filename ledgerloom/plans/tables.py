"""Table names in a reconciliation store."""

# The rules for the next ingest, and the rules that were used to classify the stored ledger.
RULES = "rules"
LEDGER_RULES = "ledger_rules"

LEDGER = "ledger"
# Row counts per file and received date. Also used to find the ledger partitions that contain a file.
FILES = "files"
# Unparseable amount cells, each with its quarantined row, and the cells that have since been corrected.
BAD_AMOUNTS = "bad_amounts"
REPAIRS = "repairs"
# Retracted files. A merge skips them if they are redelivered.
WITHDRAWN_FILES = "withdrawn_files"

BUCKET_TOTALS = "bucket_totals"
AMBIGUITY_LOG = "ambiguity_log"
RESULTS = "results"

MONTH_CLOSES = "month_closes"
