SELECT observed_at, mean_lots FROM $regional_trend WHERE region = 'Central'
