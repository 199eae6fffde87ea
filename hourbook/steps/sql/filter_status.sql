SELECT * FROM admitted
