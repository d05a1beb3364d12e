SELECT company_id, company_name, file_date FROM companies_d
