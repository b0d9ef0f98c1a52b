FROM ({{migration/migrate_employee_office}})
