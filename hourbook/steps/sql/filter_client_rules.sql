SELECT * FROM passing
