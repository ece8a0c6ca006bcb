symbol || '-' || strftime(date, '%Y%m%d') || '-' || year || 'Q' || quarter
