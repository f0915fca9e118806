SELECT * FROM checked_diagnoses WHERE len(errors) > 0
