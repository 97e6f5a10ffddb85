SELECT * EXCLUDE (step, was_applied, is_deleted)
FROM patch_steps WHERE NOT is_deleted AND step = (SELECT count(*) FROM rule_patches)
