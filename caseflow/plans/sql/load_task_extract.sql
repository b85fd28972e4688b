SELECT * EXCLUDE (codfuncionario, funcionario, tercero) FROM permit_tasks
