SELECT * FROM first_copies
