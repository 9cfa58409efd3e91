SELECT * FROM gateway_attempts
