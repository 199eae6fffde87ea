SELECT * FROM projects WHERE contains(project_name, 'Bolsa de horas')
