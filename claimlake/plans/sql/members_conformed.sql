SELECT * EXCLUDE (errors) FROM checked_members
