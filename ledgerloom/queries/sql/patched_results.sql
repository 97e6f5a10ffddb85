WITH rules AS (FROM patch_rules) FROM (${reconcile})
