SELECT * FROM levels WHERE retrieve_time = (SELECT max(retrieve_time) FROM levels)
