SELECT * FROM arb
