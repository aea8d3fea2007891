-- uses: stream_fraud_flags
SELECT * FROM stream_fraud_flags WHERE flag_id = 'F1003'
