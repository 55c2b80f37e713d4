SELECT feature_name, missing_count, fill_value, mean, scale FROM numeric_scaling
