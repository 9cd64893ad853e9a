SELECT * FROM tracker
