SELECT * EXCLUDE (outcome) FROM {{record_loans}} WHERE outcome = 'accepted'
