-- The date that the column typed_date gives, or null.
CASE WHEN regexp_matches(typed_date, '^0000-|[/-]0000\z') THEN NULL
     WHEN regexp_full_match(typed_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
         THEN try_strptime(typed_date[:10], '%Y-%m-%d')
     WHEN regexp_full_match(typed_date, '\d\d?/\d\d?/\d{4}')
         THEN coalesce(try_strptime(typed_date, '%m/%d/%Y'), try_strptime(typed_date, '%d/%m/%Y'))
     WHEN regexp_full_match(typed_date, '\d\d?-[A-Za-z]{3}-\d{4}')
         THEN try_strptime(typed_date, '%d-%b-%Y')
END::DATE
