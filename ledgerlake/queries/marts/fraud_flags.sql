-- uses: stream_fraud_flags, flag_velocity
SELECT * FROM stream_fraud_flags UNION ALL SELECT * FROM flag_velocity
