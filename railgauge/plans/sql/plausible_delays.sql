-- uses: arrival_delay
SELECT * FROM arrival_delay WHERE arrival_delay_sec BETWEEN -3600 AND 3600
