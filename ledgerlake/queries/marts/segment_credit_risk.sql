-- uses: customer_segments
SELECT * FROM customer_segments WHERE segment_name = 'Credit_Risk'
