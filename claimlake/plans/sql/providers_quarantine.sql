SELECT * FROM checked_providers WHERE len(errors) > 0
