-- Destination time-off reason extract.
SELECT group_id AS dest_org_id, code AS reason_value, enabled AS is_active
FROM group_setting WHERE kind = 'time_off_reason' AND group_id IS NOT NULL
