WITH RECURSIVE contacts AS (
    SELECT office_id, regexp_replace(number, '[^0-9]', '', 'g') AS contact
    FROM staged_phones WHERE len(contact) >= 7
    UNION SELECT office_id, lower(trim(email, ' ')) FROM staged_offices WHERE contains(email, '@')
), telling AS (
    SELECT * FROM contacts WHERE office_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), reach AS (
    SELECT office_id, office_id AS other
    FROM (SELECT office_id FROM staged_offices UNION SELECT office_id FROM staged_phones)
    WHERE office_id IS NOT NULL
    UNION
    SELECT r.office_id, b.office_id
    FROM reach r JOIN telling a ON a.office_id = r.other JOIN telling b USING (contact)
)
SELECT office_id, min(other) AS firm_id, count(*) AS members FROM reach GROUP BY office_id
